SELECT * FROM defect_manifest
