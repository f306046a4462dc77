-- The records of the files named $1, with their fields by header in the map f.
SELECT *, map(expected, list_transform(expected, lambda e: fields[list_position(names, e)])) AS f
FROM $split_lines
WHERE file_name = '$1' AND kind = 'record'
