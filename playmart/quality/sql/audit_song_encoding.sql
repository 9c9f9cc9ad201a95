WITH {{repaired_files}}
SELECT file_path, len([bad FOR bad IN is_invalid IF bad]) AS n_invalid_bytes,
    length(array_to_string(sequences[:list_position(is_invalid, true)], '')) // 2 - 1 AS first_offset, repaired_text
FROM repaired_files WHERE list_contains(is_invalid, true)
