byte_sequences AS (
    SELECT file_path, regexp_extract_all(hex(file_bytes),
        '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)[89AB].'
        || '|(?:F0[9AB].|F48.|F[1-3][89AB].)[89AB].[89AB].|..') AS sequences
    FROM song_files
),
repaired_files AS (
    SELECT file_path, sequences, [length(s) = 2 AND s >= '80' FOR s IN sequences] AS is_invalid,
        coalesce(decode(unhex(array_to_string([if(length(s) = 2 AND s >= '80', '3F', s) FOR s IN sequences], ''))), '')
            AS repaired_text
    FROM byte_sequences
)
