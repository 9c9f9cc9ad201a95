WITH {{plays}}, {{star}}
SELECT * FROM users
