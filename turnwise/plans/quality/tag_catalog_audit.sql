-- Each tag's uses and the other tags whose name differs at most in case or outer blanks.
SELECT tag_id, tag_name, coalesce(removed = 1, false) AS retired,
    (SELECT count(*) FROM tag_use u WHERE u.tag_id = t.tag_id) AS uses,
    (SELECT max(create_date) FROM tag_use u WHERE u.tag_id = t.tag_id) AS last_used_at,
    (SELECT count(*) FROM tag_catalog o WHERE o.tag_id <> t.tag_id
        AND lower(trim(o.tag_name, ' ')) = lower(trim(t.tag_name, ' '))) AS namesakes,
    coalesce(lower(trim(tag_name, ' ')) <> tag_name AND lower(trim(tag_name, ' ')) IN (
        '#connect_to_agent', '#issue_resolved', '#connect_to_agent_requested', '#genesys_call_drop',
        '#cant_hear_other_person', '#app_cant_open', '#update_install_software'
    ), false) AS missed_by_reports
FROM tag_catalog t
