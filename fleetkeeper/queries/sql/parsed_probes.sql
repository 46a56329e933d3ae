-- Each distinct probe with the fields of its status text and its number of replicas.
WITH fields AS (
    SELECT DISTINCT *, [
        nullif(trim([line[len(name) + 1:]
                     FOR line IN [ltrim(l, ' ') FOR l IN split(status_text, chr(10))]
                     IF starts_with(line, name)][1], ' ' || chr(9) || chr(13)), '')
        FOR name IN ['Slave_IO_Running:', 'Slave_SQL_Running:', 'Seconds_Behind_Master:',
                     'Master_Host:']] AS field
    FROM host_probes)
SELECT * EXCLUDE (field), field[1] AS io_running, field[2] AS sql_running,
       if(regexp_full_match(field[3], '\d{1,18}'), field[3], NULL)::BIGINT AS lag_s,
       field[4] AS upstream_host,
       coalesce(list_count(replica_hosts), 0)::INT AS replicas
FROM fields
