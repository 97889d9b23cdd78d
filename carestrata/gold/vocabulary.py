"""Labels, age bands and codes shared by gold tables and reports."""

from __future__ import annotations

from datetime import date

# Ages are computed as of a fixed date, the last one in the data, so that reruns are reproducible.
DEFAULT_AS_OF = date(2022, 4, 12)

# Age band labels and their inclusive lower bounds.
AGE_BANDS = {"0-17": 0, "18-34": 18, "35-49": 35, "50-64": 50, "65-79": 65, "80+": 80}

ALIVE, DECEASED = "Alive", "Deceased"

# HL7 encounter class codes and their display names.
VISIT_CLASSES = {
    "AMB": "Outpatient",
    "EMER": "Emergency",
    "IMP": "Inpatient",
    "HH": "Home health",
    "VR": "Virtual",
}

# The claim type included in visit costs; pharmacy claims are attributed to prescriptions.
VISIT_CLAIM_TYPE = "institutional"

CLINICAL = "Clinical condition"
SOCIAL = "Social / other finding"

# Trailing SNOMED CT semantic tags, stripped from names because they are not useful in chart labels.
CONDITION_TAGS = ("disorder", "finding", "situation")
PROCEDURE_TAGS = ("procedure", "regime/therapy")

# LOINC codes and display names of the dashboard's vital signs and lab results, by measure group.
VITAL_MEASURES = {
    "Body": {"39156-5": "BMI", "29463-7": "Body weight", "8302-2": "Body height"},
    "Heart": {
        "8480-6": "Systolic BP",
        "8462-4": "Diastolic BP",
        "8867-4": "Heart rate",
        "9279-1": "Respiratory rate",
    },
    "Diabetes": {"4548-4": "HbA1c", "2339-0": "Glucose"},
    "Cholesterol": {
        "2093-3": "Total cholesterol",
        "2085-9": "HDL cholesterol",
        "18262-6": "LDL cholesterol",
        "2571-8": "Triglycerides",
    },
    "Blood": {"718-7": "Hemoglobin"},
    "Kidney": {"38483-4": "Creatinine"},
    "Wellbeing": {
        "72514-3": "Pain score (0-10)",
        "55758-7": "PHQ-2 depression score",
        "70274-6": "GAD-7 anxiety score",
    },
}
MEASURE_NAMES = {
    code: name
    for measures in VITAL_MEASURES.values()
    for code, name in measures.items()
}
MEASURE_GROUPS = {
    code: group for group, measures in VITAL_MEASURES.items() for code in measures
}

# Systolic and diastolic blood pressure, which are recorded as components of a single observation.
BLOOD_PRESSURE_CODES = ("8480-6", "8462-4")
BLOOD_PRESSURES = tuple(MEASURE_NAMES[code] for code in BLOOD_PRESSURE_CODES)

# The years in the dashboard's year dimension, and the subset with enough data to chart.
MODEL_YEARS = range(1920, 2023)
CHART_YEARS = range(2000, 2023)
