"""A test feed of malformed and edge-case data. All corruption, including garbled text, is synthetic."""

from __future__ import annotations

import json
from random import Random
from urllib.parse import quote

from tests import builders as build

EDGE_CASE_VALUES = (
    None,
    "",
    " ",
    [],
    {},
    7,
    -2.5,
    True,
    "12.5",
    "n/a",
    ["x"],
    {"a": 1},
    [None],
    "Ã±�",
    "😀",
)
EDGE_CASE_TIMESTAMPS = (
    "2021",
    "1999-12",
    "2021-02-30",
    "2021-06-24T23:34:31.5-05:00",
    "1919-12-31T23:59:59",
    "2030-01-01",
)
EDGE_CASE_LINKS = (
    "urn:uuid:nobody",
    "urn:uuid:p0",
    "urn:uuid:p1-statement",
    "Organization/7",
    "Location?identifier=",
    "Location?identifier=other|home",
    "Location?identifier=other|ward",
    "Location?identifier=other|loc-2",
    "Organization?identifier=other|org-2|more",
    "Practitioner?identifier=http://ids.example|npi-2",
    'say "reference":"no" \\ é',
)


def _corrupt_values(node: object, rng: Random, field_name: str = "") -> object:
    if field_name and field_name not in ("resourceType", "id") and rng.random() < 0.04:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(node, dict):
        retained_keys = (
            key for key in node if key in ("resourceType", "id") or rng.random() > 0.03
        )
        return {key: _corrupt_values(node[key], rng, key) for key in retained_keys}
    if isinstance(node, list):
        return [_corrupt_values(element, rng, field_name) for element in node]
    if (
        node == build.DEFAULT_TIMESTAMP or field_name == "birthDate"
    ) and rng.random() < 0.3:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    if field_name == "reference" and rng.random() < 0.15:
        return rng.choice(EDGE_CASE_LINKS)
    return node


def _generate_patient_histories(rng: Random) -> dict[str, list[dict]]:
    files = {}
    for i in range(16):
        records = build.patient_history(
            f"p{i}", 10.25 * i, f"Illness {i % 5} (disorder)"
        )
        records[0] |= rng.choice(
            [
                {},
                {},
                {"deceasedDateTime": build.DEFAULT_TIMESTAMP},
                {"deceasedBoolean": True},
            ]
        )
        for visit_index, (org_id, location_id) in enumerate(
            [("org-2", "home"), ("org-3", "loc-2"), ("org-late", "ward")]
        ):
            links = {"serviceProvider": build.search("Organization", org_id)}
            links["location"] = [{"location": build.search("Location", location_id)}]
            records.append(build.visit(f"p{i}-visit{visit_index}", f"p{i}", **links))
        files[f"Made_Up{i}_é +'(x).json"] = [
            _corrupt_values(record, rng) for record in records
        ]
    first_history, second_history = list(files.values())[:2]
    files["renamed.json"] = first_history
    files["corrected.json"] = [
        _corrupt_values(record, rng) for record in second_history
    ]
    files["two patients.json"] = build.patient_history("q")[:1] + build.patient_history(
        "r"
    )
    files["no patient.json"] = build.patient_history("s")[1:] + [
        build.record("Goal", "g"),
        build.record("observation", "g"),
    ]
    files["misplaced.json"] = [
        build.record("Organization", "stray", identifier=build.identifiers("org-3"))
    ]
    return files


def _build_invalid_reference_records() -> list[dict]:
    return [
        build.record("Practitioner", "unlicensed"),
        build.record(
            "Practitioner",
            "second-id",
            identifier=build.identifiers("x") + build.identifiers("npi-2"),
        ),
        build.record(
            "Organization", "twin-a", identifier=build.identifiers("org-2"), name="Twin"
        ),
        build.record(
            "Organization",
            "twin-b",
            identifier=build.identifiers("org-2"),
            name="Test Clinic",
        ),
        build.record(
            "Organization",
            None,
            identifier=build.identifiers("org-2"),
            name="Nameless twin",
        ),
        build.record("Organization", "blank", identifier=build.identifiers("")),
        build.record("Location", None, identifier=build.identifiers("loc-2")),
        build.record(
            "Location",
            "loc-2",
            mode="instance",
            address=[{"city": "Listed"}],
            position={"latitude": "n/a"},
        ),
        build.record("Location", "loc-2", mode="kind"),
        build.record("Patient", "among-reference-data"),
    ]


def _build_bad_files() -> dict[str, str]:
    valid_bundle = build.bundle(build.patient_history("t"))
    return {
        "empty.json": "",
        "_hidden.json": build.bundle(build.patient_history("u")),
        "blank.json": " \r\n",
        "cut off [1].json": valid_bundle[:200],
        "two bundles.json": valid_bundle + valid_bundle,
        "page.html": "<html>Ã± �</html>",
        "key twice.json": '{"resourceType": "Bundle", "type": "batch", "type": "transaction", "entry": []}',
        "list.json": "[1, 2]",
        "100% no entry.json": '{"resourceType": "Bundle", "type": "transaction"}',
        "no entries.json": '{"resourceType": "Bundle", "type": "transaction", "entry": []}',
        "entry object.json": '{"resourceType": "Bundle", "entry": {"resource": {"resourceType": "Patient"}}}',
        "odd entries.json": '{"resourceType": "bundle", "entry": [5, null, {}, {"resource": null}, {"resource": 1}]}',
    }


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build the rows of all six feed tables, keyed by table name."""
    rng = Random(7)
    histories = _generate_patient_histories(rng)

    entries = []
    for name, records in histories.items():
        entries += build.entry_rows(records, name, loaded=rng.randrange(4))
    for row in entries:
        if rng.random() < 0.06:
            row[
                rng.choice(
                    [
                        "full_url",
                        "resource_type",
                        "resource_id",
                        "resource",
                        "bundle_type",
                    ]
                )
            ] = None
        elif rng.random() < 0.04:
            text = row["resource"]
            row["resource"] = rng.choice(
                [text[:-9], text + "}", '{"id":1,' + text[1:], f"[{text}]"]
            )
    entries += rng.sample(entries, 25)
    rng.shuffle(entries)

    late_records = [
        build.record(
            "Organization",
            "late",
            identifier=build.identifiers("org-late"),
            name="Late Clinic",
        )
    ]
    reference_entries = build.entry_rows(
        build.reference_records(), "hospitalInformation1.json"
    )
    reference_entries += build.entry_rows(
        _build_invalid_reference_records(), "hospitalInformation2.json", loaded=1
    )
    reference_entries += (
        build.entry_rows(late_records, "hospitalInformation3.json", loaded=2) * 2
    )

    bundles = {name: build.bundle(records) for name, records in histories.items()}
    bundles["practitionerInformation2.json"] = build.bundle(
        _build_invalid_reference_records(), "batch"
    )
    valid_files = build.valid_files("a", "b")
    file_rows = (
        build.file_rows(valid_files, 1)
        + build.file_rows(bundles, 3)
        + build.file_rows(_build_bad_files(), 4)
    )
    changes = {
        "a.json": None,
        "a renamed.json": valid_files["a.json"],
        "b.json": valid_files["b.json"].replace("female", "Female"),
        "renamed.json": bundles["renamed.json"],
        "empty.json": json.dumps({"resourceType": "Bundle"}),
        "new.json": build.bundle(build.patient_history("v")),
        "never there.json": None,
    }

    names = [f"Made Up+{i}é%.json" for i in range(130)] + [
        "hospitalInformation1.json",
        "x.JSON",
        "y.tmp",
    ]
    sizes = {name: rng.randrange(4) for name in names}
    source_listing = [
        {"path": f"store://a/{quote(name, safe='+')}", "length": size}
        for name, size in sizes.items()
    ]
    source_listing += source_listing[:9] + [
        {"path": source_listing[0]["path"].replace("/a/", "/b/"), "length": 9}
    ]
    landed_listing = [
        {"file_name": name, "file_size": rng.choice([size, size, 9])}
        for name, size in sizes.items()
    ]

    return {
        "bundle_entries": entries,
        "reference_entries": reference_entries,
        "bundle_files": file_rows,
        "landing_changes": [
            {"file_name": n, "changed_at": build.timestamp_for_day(9), "content": c}
            for n, c in changes.items()
        ],
        "source_listing": [
            row | {"modified_at": build.timestamp_for_day(0)} for row in source_listing
        ],
        "landed_listing": [
            row | {"modified_at": build.timestamp_for_day(1)}
            for row in rng.sample(landed_listing, 80)
        ],
    }
