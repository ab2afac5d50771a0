SELECT *, CASE
    WHEN incident_type IN ('Severe Storm', 'Hurricane', 'Flood', 'Coastal Storm', 'Tropical Storm')
        THEN 'Storm'
    WHEN incident_type IN ('Snowstorm', 'Winter Storm', 'Severe Ice Storm', 'Freezing')
        THEN 'Winter'
    WHEN incident_type IN ('Earthquake', 'Mud/Landslide') THEN 'Earthquake'
    WHEN incident_type IN ('Chemical', 'Toxic Substances') THEN 'Chemical'
    WHEN incident_type IN ('Fire', 'Biological', 'Tornado', 'Tsunami') THEN incident_type
    ELSE 'Other'
END AS incident_group
FROM costed_rows
