SELECT view_name, row_count, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'headcount_trend', count(*), sum(headcount) FROM ${headcount_trend}
    UNION ALL
    SELECT 'attrition_by_department', count(*), sum(terminations) FROM ${attrition_by_department}
    UNION ALL
    SELECT 'attrition_by_manager', count(*), sum(team_size_ever) FROM ${attrition_by_manager}
    UNION ALL
    SELECT 'recruitment_funnel', count(*), sum(applicants) FROM ${recruitment_funnel}
    UNION ALL
    SELECT 'time_to_fill', count(*), sum(filled_positions) FROM ${time_to_fill}
    UNION ALL
    SELECT 'source_effectiveness', count(*), sum(hires) FROM ${source_effectiveness}
    UNION ALL
    SELECT 'engagement_trend', count(*), sum(responses) FROM ${engagement_trend}
    UNION ALL
    SELECT 'engagement_vs_attrition', count(*), sum(attrition_same_quarter)
    FROM ${engagement_vs_attrition}
) totals (view_name, row_count, total)
