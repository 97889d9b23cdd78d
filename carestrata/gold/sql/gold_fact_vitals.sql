SELECT patient_id, named[1] AS measure, named[2] AS measure_group, value_num AS value, unit,
       effective_at::DATE AS measured_date, year(measured_date)::INTEGER AS measured_year
FROM (
    -- The LOINC code, name and group of each measure.
    SELECT *, MAP {
        '39156-5': ['BMI', 'Body'], '29463-7': ['Body weight', 'Body'], '8302-2': ['Body height', 'Body'],
        '8480-6': ['Systolic BP', 'Heart'], '8462-4': ['Diastolic BP', 'Heart'],
        '8867-4': ['Heart rate', 'Heart'], '9279-1': ['Respiratory rate', 'Heart'],
        '4548-4': ['HbA1c', 'Diabetes'], '2339-0': ['Glucose', 'Diabetes'],
        '2093-3': ['Total cholesterol', 'Cholesterol'], '2085-9': ['HDL cholesterol', 'Cholesterol'],
        '18262-6': ['LDL cholesterol', 'Cholesterol'], '2571-8': ['Triglycerides', 'Cholesterol'],
        '718-7': ['Hemoglobin', 'Blood'], '38483-4': ['Creatinine', 'Kidney'],
        '72514-3': ['Pain score (0-10)', 'Wellbeing'], '55758-7': ['PHQ-2 depression score', 'Wellbeing'],
        '70274-6': ['GAD-7 anxiety score', 'Wellbeing']
    }[code] AS named
    FROM numeric_reading
)
WHERE if(component_index IS NULL, named IS NOT NULL, named[1] LIKE '% BP')
