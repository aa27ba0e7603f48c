-- An unchanged copy.
SELECT * FROM tag_use
