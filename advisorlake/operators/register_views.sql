-- register_views: row counts of the three named views. Uses the views advisor_monthly,
-- office_monthly and client_profiles.
SELECT 'advisor_monthly' AS view_name, COUNT(*) AS row_count FROM advisor_monthly
UNION ALL SELECT 'office_monthly', COUNT(*) FROM office_monthly
UNION ALL SELECT 'client_profiles', COUNT(*) FROM client_profiles
