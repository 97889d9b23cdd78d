SELECT resource_type,
       CASE WHEN typed_rows IS NOT NULL THEN 'typed'
            WHEN resource_type IN ('DiagnosticReport', 'ExplanationOfBenefit', 'DocumentReference', 'CarePlan',
                'CareTeam', 'AllergyIntolerance', 'Device', 'SupplyDelivery', 'ImagingStudy', 'Medication',
                'MedicationAdministration', 'Provenance', 'PractitionerRole') THEN 'later'
            ELSE 'unknown' END AS handling,
       records, typed_rows, typed_rows - records AS difference
FROM gold_record_counts LEFT JOIN typed_row_count USING (resource_type)
