-- The variables of each codebook. DuckDB has no XML reader, so notes are cut out and the rest is matched as text.
WITH elements AS (
    SELECT extract_name,
           unnest(xml_text.regexp_replace('(?s)<txt>.*?</txt>', '', 'g')
                          .regexp_extract_all('(?s)<var\s.*?</var>')) AS xml
    FROM codebook
)
SELECT extract_name, xml,
       regexp_extract(xml, '\sname="([^"]*)"', 1) AS var_name,
       regexp_extract(xml, 'StartPos="(\d+)"', 1)::INT AS start_pos,
       regexp_extract(xml, 'width="(\d+)"', 1)::INT AS width,
       coalesce(try_cast(regexp_extract(xml, 'dcml="(\d+)"', 1) AS INT), 0) AS decimals
FROM elements
