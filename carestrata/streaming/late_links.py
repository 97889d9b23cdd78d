"""Quarantine visits until their late-arriving organization is loaded.

A row's arrival time is its loaded_at, regardless of processing order. Lateness is unbounded, so there
is no watermark, and state is kept in queryable tables rather than in a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carestrata.functions.links import search_key
from carestrata.functions.sql import named_struct
from carestrata.operators.records import records
from carestrata.operators.relational import aggregate, lookup, project, union_all
from carestrata.session import checkpoint
from carestrata.silver.typed import ENCOUNTER, ORGANIZATION
from carestrata.sources.store import PendingVersion, Version
from carestrata.streaming.revisions import get_latest_revisions, upsert_rows

ORGANIZATIONS = "organization_arrivals"
QUARANTINED = "quarantined_visits"
RESOLVED = "resolved_visits"

_VISIT_KEY = ["file_name", "entry_index"]
_VISIT_COLUMNS = (*_VISIT_KEY, "encounter_id", "organization_link", "arrived_at")
_ORGANIZATION_JOIN_KEY = search_key("organization_link")


def build_arrival_stream(
    patient_entries: DataFrame, reference_entries: DataFrame
) -> DataFrame:
    """Union visits that reference an organization with organizations that have a join key into one stream."""
    visits = project(
        records(patient_entries, "Encounter"),
        *_VISIT_KEY,
        encounter_id="resource_id",
        organization_link=ENCOUNTER.fields["organization_link"],
        arrived_at="loaded_at",
    )
    organizations = project(
        records(reference_entries, "Organization"),
        link_key=ORGANIZATION.fields["link_key"],
        arrival=named_struct(
            time="loaded_at", lacks_id="resource_id IS NULL", id="resource_id"
        ),
    )
    return union_all(
        [
            visits.filter("organization_link IS NOT NULL"),
            organizations.filter("link_key IS NOT NULL"),
        ]
    )


def resolve(batch: DataFrame, draft: PendingVersion) -> None:
    """Resolve links for new visits, and reprocess stored visits whose organization has a new earliest arrival."""
    batch = checkpoint(batch)
    visits = (
        batch.filter("organization_link IS NOT NULL").select(*_VISIT_COLUMNS).distinct()
    )
    batch_arrivals = aggregate(
        batch.filter("link_key IS NOT NULL"), "link_key", arrival="min(arrival)"
    )
    if ORGANIZATIONS in draft:
        visits = visits.join(
            union_all([draft[QUARANTINED], draft[RESOLVED]]), _VISIT_KEY, "left_anti"
        )
        known_arrivals = _get_earliest_arrivals(draft).withColumnRenamed(
            "arrival", "known"
        )
        earlier = batch_arrivals.join(known_arrivals, "link_key", "left").filter(
            "known IS NULL OR arrival < known"
        )
        earlier = checkpoint(earlier.drop("known"))
        if not earlier.isEmpty():
            draft.append(ORGANIZATIONS, earlier)
            _reprocess_visits(draft, earlier)
    else:
        draft.append(ORGANIZATIONS, batch_arrivals)

    late_links = checkpoint(
        _resolve_organization_links(visits, _get_earliest_arrivals(draft)).filter(
            "state <> 'on_time'"
        )
    )
    draft.append(QUARANTINED, late_links.filter("state = 'quarantined'"))
    upsert_rows(draft, RESOLVED, late_links.filter("state = 'resolved'"))


def get_late_linked_visits(tables: Version) -> DataFrame:
    """Return all visits that arrived before their organization, whether resolved or still quarantined."""
    return tables[QUARANTINED].union(
        get_latest_revisions(tables[RESOLVED], *_VISIT_KEY).filter("state = 'resolved'")
    )


def _reprocess_visits(draft: PendingVersion, earlier: DataFrame) -> None:
    """Reprocess visits whose join key is in `earlier`. Rewrite the quarantine table only if rows are released."""
    released = lookup(
        draft[QUARANTINED], earlier, "left_semi", link_key=_ORGANIZATION_JOIN_KEY
    )
    affected = union_all(
        [
            released,
            lookup(
                draft[RESOLVED], earlier, "left_semi", link_key=_ORGANIZATION_JOIN_KEY
            ),
        ]
    )
    upsert_rows(
        draft,
        RESOLVED,
        _resolve_organization_links(
            affected.select(*_VISIT_COLUMNS).distinct(), earlier
        ),
    )
    if not released.isEmpty():
        draft.replace(
            QUARANTINED,
            lookup(
                draft[QUARANTINED],
                earlier,
                "left_anti",
                link_key=_ORGANIZATION_JOIN_KEY,
            ),
        )


def _get_earliest_arrivals(tables: Version) -> DataFrame:
    return aggregate(tables[ORGANIZATIONS], "link_key", arrival="min(arrival)")


def _resolve_organization_links(
    visits: DataFrame, organizations: DataFrame
) -> DataFrame:
    state_expr = "CASE arrival.time > arrived_at WHEN true THEN 'resolved' WHEN false THEN 'on_time' ELSE 'quarantined' END"
    joined = lookup(visits, organizations, link_key=_ORGANIZATION_JOIN_KEY)
    return project(
        joined,
        *_VISIT_COLUMNS,
        state=state_expr,
        resolved_at="arrival.time",
        organization_id="arrival.id",
    )
