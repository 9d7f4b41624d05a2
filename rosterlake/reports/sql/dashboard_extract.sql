-- Every fact row is copied to each selection that takes it, and each selection is one group.
WITH staff AS (
    SELECT *, snapshot_date = max(snapshot_date) OVER (PARTITION BY period, chosen_department,
        chosen_location) AND headcount_flag = 1 AS closes
    FROM ${dated_snapshot},
        unnest(['all', year::VARCHAR, quarter_name]) p (period),
        unnest([NULL, department_name]) d (chosen_department),
        unnest([NULL, location_name]) l (chosen_location)
    WHERE year <= 2025
), items AS (
    SELECT period, chosen_department, chosen_location, 'executive_scorecard' AS visual,
        unnest(['total_headcount', 'new_hires', 'employee_exits', 'overall_attrition_pct',
            'voluntary_attrition_pct']) AS item,
        unnest([count(*) FILTER (closes), sum(new_hire_flag), sum(termination_flag),
            100 * sum(termination_flag) * count(DISTINCT snapshot_date)
                / nullif(sum(headcount_flag), 0),
            100 * sum(voluntary_termination_flag) * count(DISTINCT snapshot_date)
                / nullif(sum(headcount_flag), 0)]) AS value
    FROM staff GROUP BY 1, 2, 3
    UNION ALL
    SELECT period, chosen_department, chosen_location, 'headcount_distribution', member, count(*)
    FROM staff, unnest(['department:' || department_name, 'location:' || location_name,
        'job_level:' || level_name]) m (member)
    WHERE closes GROUP BY ALL
    UNION ALL
    SELECT period, chosen_department, chosen_location, 'termination_reasons',
        coalesce(termination_reason, ''), count(*)
    FROM staff WHERE termination_flag = 1 GROUP BY ALL
    UNION ALL
    SELECT period, chosen_department, chosen_location, 'attrition_by_tenure_band',
        ['<1yr', '1-2yr', '2-3yr', '3yr+'][least(4 * tenure_days // 1461 + 1, 4)], count(*)
    FROM staff WHERE termination_flag = 1 GROUP BY ALL
    UNION ALL
    SELECT period, chosen_department, NULL,
        unnest(repeat(['executive_scorecard'], 2) || repeat(['engagement_heatmap'], 5)),
        unnest(['avg_engagement', 'enps', 'manager_effectiveness', 'growth', 'recognition',
            'workload', 'belonging']),
        unnest([avg(engagement), avg(enps_points), avg(manager_score),
            avg(score) FILTER (category = 'Growth'), avg(score) FILTER (category = 'Recognition'),
            avg(score) FILTER (category = 'Workload'), avg(score) FILTER (category = 'Belonging')])
    FROM ${scored_answers},
        unnest(['all', year::VARCHAR, quarter_name]) p (period),
        unnest([NULL, department_name]) d (chosen_department)
    GROUP BY 1, 2
    UNION ALL
    SELECT period, chosen_department, NULL,
        unnest(repeat(['executive_scorecard'], 2) || repeat(['funnel_stages'], 5)),
        unnest(['avg_time_to_fill_days', 'hiring_conversion_pct',
            'Applied', 'Phone Screen', 'Onsite', 'Offer', 'Hired']),
        unnest([avg(time_to_fill_days), avg(100 * hired_flag), count(*),
            sum(reached_phone_screen_flag), sum(reached_onsite_flag), sum(reached_offer_flag),
            sum(hired_flag)])
    FROM ${dated_applications},
        unnest(['all', year::VARCHAR, quarter_name]) p (period),
        unnest([NULL, department_name]) d (chosen_department)
    GROUP BY 1, 2
    UNION ALL
    SELECT 'all', department, location, 'executive_scorecard', 'open_requisitions', count(*)
    FROM ${silver_requisitions}
    WHERE lower(status) = 'open'
    GROUP BY CUBE (department, location)
    HAVING count(*) > 0 AND (department IS NOT NULL OR grouping(department) = 1)
        AND (location IS NOT NULL OR grouping(location) = 1)
)
SELECT period, chosen_department AS department_name, chosen_location AS location_name, visual, item,
    value::DOUBLE AS value
FROM items
WHERE value IS NOT NULL
