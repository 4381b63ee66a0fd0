-- uses: core_triples
SELECT graph, typed.object AS entity_class, count(DISTINCT subject) AS entity_count, count(*) AS triple_count
FROM core_triples typed JOIN core_triples described USING (graph, subject)
WHERE typed.predicate = 'rdf:type' GROUP BY ALL
