SELECT *
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS object FROM archived_messages)
WHERE json_type(object) = 'OBJECT'
