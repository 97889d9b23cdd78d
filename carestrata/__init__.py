"""Transform FHIR health-record bundles into validated, analysis-ready tables on Apache Spark."""

__version__ = "0.1.0"
