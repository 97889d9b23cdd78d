"""Patient and organization dimension tables."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from carestrata.functions.sql import literal, translate
from carestrata.functions.times import age_in_years, utc_date, utc_year
from carestrata.gold.vocabulary import AGE_BANDS, ALIVE, DECEASED, DEFAULT_AS_OF
from carestrata.operators.relational import extend, project

OLDEST_AGE_BAND = max(AGE_BANDS, key=AGE_BANDS.get)
AGE_BAND_ORDER = translate("age_band", AGE_BANDS)


def age_band(age: str, unknown_band: str = OLDEST_AGE_BAND) -> str:
    """Map an age to its age band, using `unknown_band` if the age is null."""
    when_clauses = " ".join(
        f"WHEN {age} < {AGE_BANDS[next_band]} THEN '{band}'"
        for band, next_band in pairwise(AGE_BANDS)
    )
    return f"CASE WHEN {age} IS NULL THEN {literal(unknown_band)} {when_clauses} ELSE '{OLDEST_AGE_BAND}' END"


def patients(
    silver_patient: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    unknown_band: str = OLDEST_AGE_BAND,
) -> DataFrame:
    """Build the patient dimension with vital status and age at death, or on `as_of` if there is no death date.

    Patients without a birth date have a null age and are assigned to `unknown_band`.
    """
    age_as_of = f"coalesce({utc_date('deceased_at')}, DATE '{as_of.isoformat()}')"
    return project(
        extend(silver_patient, age=age_in_years("birth_date", age_as_of)),
        "patient_id",
        "gender",
        "birth_date",
        "is_deceased",
        vital_status=f"if(is_deceased, '{DECEASED}', '{ALIVE}')",
        death_year=utc_year("deceased_at"),
        age_years="age",
        age_band=age_band("age", unknown_band),
        marital_status="marital_status",
        city="city",
    )


def build_dim_organization(silver_organization: DataFrame) -> DataFrame:
    """Build the organization dimension (hospitals and clinics)."""
    return project(
        silver_organization,
        "organization_id",
        organization="name",
        organization_type="type_text",
        city="city",
    )
