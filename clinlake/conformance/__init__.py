"""Bundle validation against the FHIR R4 model: required elements, types, cardinalities and allowed codes."""
