SELECT incident_type, project_size
FROM public_assistance
WHERE disaster_number = 4339
