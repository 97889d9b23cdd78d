SELECT * FROM described_visit WHERE NOT is_resolved
