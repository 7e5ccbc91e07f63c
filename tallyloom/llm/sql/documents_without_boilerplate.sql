WITH lines AS MATERIALIZED (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT content, true AS removed FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 10
)
SELECT doc_id, count(line) AS n_lines, count(removed) AS n_removed,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), ''), NULL) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN boilerplate USING (content) GROUP BY doc_id
