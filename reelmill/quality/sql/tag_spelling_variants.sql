WITH {{domain/terms}}
SELECT tag, mentions, first_value(tag) OVER spellings AS usual_tag,
    first_value(mentions) OVER spellings AS usual_mentions
FROM (SELECT tag, count(*) AS mentions FROM tag_mentions GROUP BY tag)
WINDOW spellings AS (PARTITION BY lower(nfc_normalize(trim(tag, ' '))) ORDER BY mentions DESC, tag)
QUALIFY tag <> usual_tag
