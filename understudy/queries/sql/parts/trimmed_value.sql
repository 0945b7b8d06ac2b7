-- The column value without Unicode white space at its ends.
regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
