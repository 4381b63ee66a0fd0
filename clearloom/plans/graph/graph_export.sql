-- uses: core_triples
WITH named AS (
    SELECT *, list_transform(
        [subject, predicate, CASE WHEN datatype = '@id' THEN object ELSE datatype END],
        lambda name: '<' || array_to_string(list_transform(
            string_split(CASE
                WHEN name LIKE 'rdf:%' THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#' || name[5:]
                WHEN name LIKE 'xsd:%' THEN 'http://www.w3.org/2001/XMLSchema#' || name[5:]
                WHEN name LIKE 'https:%' THEN name
                ELSE 'https://example.org/ontology/' || name END, ''),
            lambda letter: CASE WHEN unicode(letter) <= 32 OR contains('\<>"{}|^`', letter)
                THEN printf('%%%02X', unicode(letter)) ELSE letter END), '') || '>') AS iris
    FROM core_triples
)
SELECT DISTINCT graph, iris[1] || ' ' || iris[2] || ' ' || CASE WHEN datatype = '@id' THEN iris[3] ELSE
        '"' || replace(replace(replace(replace(object, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"'
        || CASE WHEN datatype = 'xsd:string' THEN '' ELSE '^^' || iris[3] END
    END || ' .' AS line
FROM named
