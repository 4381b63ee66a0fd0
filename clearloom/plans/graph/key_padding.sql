-- The white space that keys lose at both ends.
SELECT '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS padding
