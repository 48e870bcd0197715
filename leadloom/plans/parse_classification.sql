-- Each context's latest classifier reply read into an audience and a position.
WITH latest_reply AS (
    SELECT context, arg_max(status, responded_at) AS status, arg_max(response, responded_at) AS response
    FROM classifier_responses GROUP BY context
), reply AS (
    SELECT context, parsed,
           CASE WHEN parsed AND json_exists(js, '$.audience') THEN json_extract_string(js, '$.audience') ELSE 'Other' END AS raw_audience,
           CASE WHEN parsed AND json_exists(js, '$.position') THEN json_extract_string(js, '$.position') ELSE 'Other' END AS raw_position
    FROM (SELECT context, js, coalesce(json_type(js) = 'OBJECT', false) AS parsed
          FROM (SELECT context, CASE WHEN status = 'ok' AND json_valid(response) THEN CAST(response AS JSON) END AS js
                FROM latest_reply))
), parsed_reply AS (
    SELECT context,
           CASE WHEN ok THEN raw_audience ELSE 'Other' END AS audience,
           CASE WHEN ok THEN raw_position ELSE 'Other' END AS position,
           parsed
    FROM (SELECT *, parsed AND coalesce(raw_audience IN ('Venture Capital Related', 'Venture Capital Backed Startup',
                                                         'Marketing Agency', 'Other'), false) AS ok
          FROM reply)
)
SELECT context, audience, position, parsed FROM parsed_reply
