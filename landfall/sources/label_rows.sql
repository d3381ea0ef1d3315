-- Every port label line, parsed. The current file has no edition_date.
-- uses: state_names
WITH stacked AS (
    SELECT * FROM port_labels UNION ALL BY NAME SELECT * FROM port_label_editions
), parts AS (
    SELECT *,
           string_split(label_line, '=') AS pieces,
           string_split(pieces[2], ',') AS tokens,
           string_split(lower(regexp_replace(tokens[1], '[''\t]', '', 'g')), ' ') AS words
    FROM stacked
)
SELECT edition_date,
       label_line,
       contains(label_line, 'No PORT Code') OR contains(label_line, 'Collapsed') AS is_placeholder,
       regexp_replace(pieces[1], '['' \t]', '', 'g') AS code,
       array_to_string(list_transform(words, lambda w: upper(w[1]) || w[2:]), ' ') AS city,
       statename
FROM parts LEFT JOIN state_names ON abbreviation = regexp_replace(tokens[2], '['' ]', '', 'g')
