-- uses: stamped_lines
WITH calls AS (
    SELECT *, [word FOR word IN split(line_text[21:], ' ') IF word <> ''] AS words
    FROM stamped_lines
    WHERE log_name = 'hook'),
arguments AS (
    SELECT source, line_no, ts, [
        coalesce([word[len(name) + 1:] FOR word IN words IF starts_with(word, name)][-1], '')
        FOR name IN ['event=', 'initiator=', 'live_nodes=', 'slave_list=']] AS argument
    FROM calls
    WHERE ts IS NOT NULL AND len([
        word FOR word IN words
        IF NOT regexp_matches(word, '^(initiator|event|live_nodes|slave_list)=')]) = 0),
parsed AS (
    SELECT source, line_no, ts, nullif(argument[1], '') AS event_name,
           nullif(translate(split_part(argument[2], ':', 1), '[]', ''), '') AS initiator, [
               coalesce(array_to_string([
                   host FOR host IN [
                       translate(split_part(node, ':', 1), '[]', '') FOR node IN split(nodes, ',')]
                   IF host <> ''], ','), '')
               FOR nodes IN argument[3:4]] AS lists
    FROM arguments)
SELECT source, line_no, parsed.ts IS NOT NULL AS valid, parsed.ts, event_name, initiator,
       lists[1] AS live_nodes, lists[2] AS replica_nodes
FROM calls LEFT JOIN parsed USING (source, line_no)
