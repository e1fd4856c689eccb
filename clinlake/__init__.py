"""A Spark lakehouse for clinical data that transforms FHIR R4 bundles into a tested star schema and reports."""

__version__ = "0.1.0"
