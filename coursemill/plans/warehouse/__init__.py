"""The warehouse: staging (stg), detail (dds) and mart (cdm) layers."""
