"""Builders for small test records, bundles and feeds. All people, places and notes are synthetic."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carestrata import catalog
from carestrata.datasets import Datasets
from carestrata.sources.feed import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
DEFAULT_TIMESTAMP = "2021-06-24T10:00:00Z"


def timestamp_for_day(day_offset: float) -> datetime:
    return datetime(2022, 4, 15, tzinfo=UTC) + timedelta(days=day_offset)


def codeable_concept(code: str, text: str | None = None) -> dict:
    return {
        "coding": [{"system": "http://codes.example", "code": code, "display": text}],
        "text": text,
    }


def reference_to(record_id: str) -> dict:
    return {"reference": f"urn:uuid:{record_id}"}


def search(resource_type: str, key: str) -> dict:
    return {"reference": f"{resource_type}?identifier=http://ids.example|{key}"}


def identifiers(key: str) -> list[dict]:
    return [{"system": "http://ids.example", "value": key}]


def record(resource_type: str, record_id: str | None, **fields: object) -> dict:
    return {"resourceType": resource_type, "id": record_id, **fields}


def visit(record_id: str, patient: str = "p", **fields: object) -> dict:
    defaults = {
        "status": "finished",
        "class": {"code": "AMB"},
        "type": [codeable_concept("1", "Check-up")],
        "subject": reference_to(patient),
        "period": {"start": DEFAULT_TIMESTAMP, "end": "2021-06-24T10:30:00Z"},
        "participant": [{"individual": search("Practitioner", "npi-1")}],
        "serviceProvider": search("Organization", "org-1"),
        "location": [{"location": search("Location", "loc-1")}],
    }
    return record("Encounter", record_id, **defaults | fields)


def claim(
    record_id: str,
    visit_id: str,
    amount: object,
    kind: str = "institutional",
    patient: str = "p",
) -> dict:
    return record(
        "Claim",
        record_id,
        type=codeable_concept(kind),
        patient=reference_to(patient),
        billablePeriod={"start": DEFAULT_TIMESTAMP, "end": DEFAULT_TIMESTAMP},
        provider=search("Organization", "org-1"),
        item=[{"encounter": [reference_to(visit_id)]}],
        total={"value": amount, "currency": "USD"},
    )


def quantity(code: str, value: object, unit: str = "u") -> dict:
    return {
        "code": codeable_concept(code),
        "valueQuantity": {"value": value, "unit": unit},
    }


def reference_records() -> list[dict]:
    address = {"city": "Testton", "state": "QX"}
    name = [{"prefix": ["Dr."], "given": ["Ada"], "family": "Example"}]
    return [
        record(
            "Practitioner",
            "doctor",
            identifier=identifiers("npi-1"),
            name=name,
            address=[address],
        ),
        record(
            "Organization",
            "clinic",
            identifier=identifiers("org-1"),
            name="Test Clinic",
            address=[address],
        ),
        record(
            "Location",
            "ward",
            identifier=identifiers("loc-1"),
            name="Ward",
            address=address,
            position={"latitude": 1.5},
        ),
        record("Location", "home", mode="kind", description="At home"),
    ]


def patient_history(
    name: str, cost: float = 100.25, condition: str = "Cough (disorder)"
) -> list[dict]:
    """Build a patient's records that pass all validation rules and cover every flattened resource type."""
    common = {
        "subject": reference_to(name),
        "encounter": reference_to(f"{name}-visit"),
        "status": "final",
    }
    patient_refs = {
        "patient": reference_to(name),
        "encounter": reference_to(f"{name}-visit"),
    }
    location_ref = search("Location", "loc-1")
    obs_fields = {**common, "effectiveDateTime": DEFAULT_TIMESTAMP}
    rx_fields = {
        **common,
        "authoredOn": DEFAULT_TIMESTAMP,
        "requester": search("Practitioner", "npi-1"),
    }
    note = {
        "contentType": "text/plain",
        "data": base64.b64encode("Made-up note, é.\n".encode()).decode(),
    }
    return [
        record(
            "Patient",
            name,
            name=[{"family": "Madeup"}],
            telecom=[{"value": "555-0100"}],
            gender="female",
            birthDate="1980-02-29",
            maritalStatus=codeable_concept("M"),
            address=[
                {
                    "line": ["1 Invented Street"],
                    "city": "Testton",
                    "state": "QX",
                    "postalCode": "00100",
                }
            ],
        ),
        visit(f"{name}-visit", name),
        record(
            "Condition",
            f"{name}-ill",
            **common,
            code=codeable_concept("2", condition),
            onsetDateTime=DEFAULT_TIMESTAMP,
        ),
        record(
            "Condition",
            f"{name}-sore",
            **common,
            code=codeable_concept("3", "Sore toe"),
            abatementDateTime=DEFAULT_TIMESTAMP,
        ),
        record(
            "Condition",
            f"{name}-busy",
            **common,
            code=codeable_concept("4", "Stress (finding)"),
            recordedDate=DEFAULT_TIMESTAMP,
        ),
        record(
            "Procedure",
            f"{name}-scan",
            **common,
            code=codeable_concept("5", "Scan (procedure)"),
            performedPeriod={"start": DEFAULT_TIMESTAMP},
            location=location_ref,
            reasonReference=[reference_to(f"{name}-ill")],
        ),
        record(
            "Immunization",
            f"{name}-jab",
            **patient_refs,
            vaccineCode=codeable_concept("6", "Flu"),
            occurrenceDateTime=DEFAULT_TIMESTAMP,
        ),
        record(
            "MedicationRequest",
            f"{name}-rx",
            **rx_fields,
            medicationCodeableConcept=codeable_concept("7", "Syrup"),
        ),
        record(
            "MedicationRequest",
            f"{name}-rx2",
            **rx_fields,
            medicationReference=reference_to(f"{name}-drug"),
        ),
        record("Medication", f"{name}-drug", code=codeable_concept("8", "Drops")),
        record("Observation", f"{name}-bmi", **obs_fields, **quantity("39156-5", 22.5)),
        record(
            "Observation",
            f"{name}-bp",
            **obs_fields,
            component=[quantity("8480-6", 120), quantity("8462-4", 80)],
        ),
        record(
            "Observation",
            f"{name}-mood",
            **obs_fields,
            code=codeable_concept("9"),
            valueString="fine",
        ),
        record(
            "DiagnosticReport",
            f"{name}-report",
            **obs_fields,
            result=[reference_to(f"{name}-bmi"), reference_to(f"{name}-bp")],
        ),
        claim(f"{name}-claim", f"{name}-visit", cost, patient=name)
        | {"procedure": [reference_to(f"{name}-scan")]},
        record(
            "ExplanationOfBenefit",
            f"{name}-statement",
            patient=reference_to(name),
            claim=reference_to(f"{name}-claim"),
            created=DEFAULT_TIMESTAMP,
            item=[{"encounter": [reference_to(f"{name}-visit")]}],
            total=[{"amount": {"value": cost}}],
            contained=[record("Coverage", "coverage", beneficiary=reference_to(name))],
            insurance=[{"coverage": {"reference": "#coverage"}}],
            facility=search("Location", "home"),
        ),
        record(
            "DocumentReference",
            f"{name}-note",
            subject=reference_to(name),
            date=DEFAULT_TIMESTAMP,
            context={"encounter": [reference_to(f"{name}-visit")]},
            content=[{"attachment": note}],
        ),
        record(
            "CarePlan",
            f"{name}-plan",
            **common,
            category=[codeable_concept("10", "Rest")],
            period={"start": DEFAULT_TIMESTAMP},
        ),
        record(
            "AllergyIntolerance",
            f"{name}-allergy",
            **patient_refs,
            clinicalStatus=codeable_concept("active"),
        ),
        record(
            "MedicationAdministration",
            f"{name}-given",
            subject=reference_to(name),
            context=reference_to(f"{name}-visit"),
        ),
    ]


def bundle(records: Iterable[dict], bundle_type: str = "transaction") -> str:
    entries = [
        {"fullUrl": f"urn:uuid:{resource.get('id')}", "resource": resource}
        for resource in records
    ]
    return json.dumps(
        {"resourceType": "Bundle", "type": bundle_type, "entry": entries},
        indent=1,
        ensure_ascii=False,
    )


def write_landing_files(landing_dir: Path, files: dict[str, str]) -> str:
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (landing_dir / name).write_bytes(content.encode())
    return str(landing_dir)


def valid_files(*patients: str) -> dict[str, str]:
    files = {f"{name}.json": bundle(patient_history(name)) for name in patients}
    return {"hospitalInformation1.json": bundle(reference_records(), "batch"), **files}


def entry_rows(
    records: Iterable[dict], file_name: str = "file.json", loaded: float = 0
) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "bundle_type": "transaction",
            "entry_index": index,
            "full_url": resource["id"] and f"urn:uuid:{resource['id']}",
            "resource_type": resource["resourceType"],
            "resource_id": resource["id"],
            "resource": json.dumps(resource),
            "loaded_at": timestamp_for_day(loaded),
        }
        for index, resource in enumerate(records)
    ]


def file_rows(files: dict[str, str], delivery: int = 1) -> list[dict]:
    return [
        {
            "file_name": name,
            "delivery": delivery,
            "modified_at": timestamp_for_day(delivery),
            "content": content,
        }
        for name, content in files.items()
    ]


def arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def create_dataframe(
    spark: SparkSession, table: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def create_datasets(spark: SparkSession, records: Iterable[dict]) -> Datasets:
    """Build datasets from a single file containing both patient records and reference data."""
    return catalog.build_datasets(
        {
            "silver_entries": create_dataframe(
                spark, "bundle_entries", entry_rows(records)
            )
        }
    )


def write_feed(feed_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given rows to a feed directory and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), feed_dir / f"{table}.parquet"
        )
    return str(feed_dir)


def append_to_feed(feed_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append rows as a new part file to a feed table stored as a directory."""
    table_dir = feed_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
