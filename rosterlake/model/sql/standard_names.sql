-- The winning standard name of each spelling on the alias sheet.
SELECT label_kind, lower(trim(raw_label, ' ')) AS spelling,
    min(trim(standard_label, ' ')) AS standard_name
FROM label_aliases
WHERE trim(standard_label, ' ') <> ''
GROUP BY ALL
