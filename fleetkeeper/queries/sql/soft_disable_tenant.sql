-- uses: moves
SELECT region, id AS old_cfac_id,
       CASE outcome WHEN 'disabled' THEN id * 1000000 ELSE id END AS cfas_cfac_id, outcome
FROM (
    SELECT region, cfas_cfac_id AS id, CASE
        WHEN NOT EXISTS (
            FROM moves m
            WHERE m.region = s.region AND m.src_id = s.cfas_cfac_id AND retire AND NOT keep_id)
            THEN 'untouched'
        WHEN cfas_cfac_id NOT BETWEEN 1 AND 9223372036854 THEN 'refused_id'
        WHEN EXISTS (
            FROM cfas_account_settings o
            WHERE o.region = s.region AND o.cfas_cfac_id = s.cfas_cfac_id::HUGEINT * 1000000)
            THEN 'refused_collision'
        ELSE 'disabled' END AS outcome
    FROM cfas_account_settings s)
