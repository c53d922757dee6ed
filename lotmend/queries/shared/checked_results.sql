-- Every result with its JSON document, and whether it breaks the result schema.
WITH results AS (
    SELECT *, CASE WHEN json_valid(request) THEN CAST(request AS JSON) END AS document
    FROM lot_history
    WHERE method = 'RESULTAT'
), members AS (
    SELECT history_id, regexp_replace(member.fullkey, '\[[0-9]+\]', '#', 'g') AS path,
           member.type AS kind, CAST(member.atom AS VARCHAR) AS atom
    FROM results, json_tree(document) AS member
    WHERE member.type <> 'NULL'
), misfits AS (
    SELECT history_id
    FROM members
    WHERE CASE
        WHEN regexp_full_match(path,
                '\$\.(ETP_ID|REQUEST_ID|PAYLOAD\.(PROC_ID|DVR|SROK|AVANSDAY|RASCHOT|VERSION'
                || '|FINSRC#\.NPOS|GRAFICS#\.(FINYEAR|MONTH)|SPECIFICATIONS#\.(NPOS|FINYEAR'
                || '|TOVAREDIZM|PROPERTIES#\.(PROP_NUMB|VAL_NUMB)|SPLIT#\.MONTH)))')
            THEN kind NOT LIKE '%BIGINT' OR TRY_CAST(atom AS INTEGER) IS NULL
        WHEN regexp_full_match(path,
                '\$\.PAYLOAD\.(LOTID|SUMMA|SUMNDS|AVANS|FINSRC#\.(SUMMA|AVANS)'
                || '|GRAFICS#\.(TOVARSUMMA|AVANS)|SPECIFICATIONS#\.(TOVARPRICE|TOVARSUMMA))')
            THEN kind NOT LIKE '%BIGINT' OR TRY_CAST(atom AS BIGINT) IS NULL
        WHEN regexp_full_match(path, '\$\.PAYLOAD\.SPECIFICATIONS#(\.SPLIT#)?\.TOVARAMOUNT')
            THEN kind = 'BOOLEAN' OR TRY_CAST(atom AS DECIMAL(28, 6)) IS NULL
        WHEN regexp_full_match(rtrim(path, '#'),
                '\$\.PAYLOAD\.(FINSRC|GRAFICS|LINKS|SPECIFICATIONS(#\.(PROPERTIES|NOTE|SPLIT))?)')
            THEN kind <> CASE WHEN path LIKE '%#' THEN 'OBJECT' ELSE 'ARRAY' END
        WHEN path = '$.PAYLOAD' THEN kind <> 'OBJECT'
    END
)
SELECT *,
       json_type(document) IS DISTINCT FROM 'OBJECT'
           OR history_id IN (SELECT history_id FROM misfits) AS broken
FROM results
