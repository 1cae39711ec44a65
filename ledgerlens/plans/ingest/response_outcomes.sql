SELECT chain, response_id, kind, cycle_id,
    CASE
        WHEN error IS NOT NULL THEN 'error'
        WHEN chain = 'bitcoin' THEN CASE
            WHEN http_status = 404 THEN 'absent'
            WHEN http_status IS NULL OR http_status >= 400 OR body IS NULL THEN 'error'
            WHEN kind IN ('block', 'txids', 'tx') AND doc IS NULL THEN 'error'
            ELSE 'ok' END
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'error'
        WHEN chain = 'ethereum' AND (doc ->> '$.error') IS NOT NULL THEN 'error'
        WHEN (doc ->> '$.result') IS NULL THEN if(kind = 'tip', 'error', 'absent')
        ELSE 'ok'
    END AS outcome
FROM {{readable_responses}}
