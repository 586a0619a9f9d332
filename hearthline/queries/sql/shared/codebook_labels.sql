-- Each category's label, and the variable's own title under a null code.
-- uses: codebook_variables
WITH parts AS (
    SELECT extract_name, var_name,
           unnest(list_append(regexp_extract_all(xml, '(?s)<catgry>.*?</catgry>'),
                              regexp_replace(xml, '(?s)<catgry>.*?</catgry>', '', 'g'))) AS part
    FROM codebook_variables
), raw AS (
    SELECT *, regexp_extract(part, '(?s)<labl[^>]*>(.*?)</labl>', 1) AS text FROM parts WHERE contains(part, '<labl')
)
SELECT extract_name, var_name,
       try_cast(regexp_extract(part, '(?s)<catValu>(.*?)</catValu>', 1) AS BIGINT) AS code,
       trim(if(contains(text, '<![CDATA['),
               text.replace('<![CDATA[', '').replace(']]>', ''),
               text.replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&')),
            E' \t\r\n') AS label
FROM raw
