WITH {{accepted_files}}
SELECT * FROM accepted_files
