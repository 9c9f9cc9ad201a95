WITH {{plays}}, {{star}}
SELECT * FROM instants
