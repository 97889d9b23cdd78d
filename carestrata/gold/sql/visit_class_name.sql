-- HL7 encounter class codes and their plain names.
SELECT * FROM (
    VALUES ('AMB', 'Outpatient'), ('EMER', 'Emergency'), ('IMP', 'Inpatient'), ('HH', 'Home health'), ('VR', 'Virtual')
) AS classes(class_code, class_name)
