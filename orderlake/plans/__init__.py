"""The jobs: profiling, data quality, silver cleaning, the star schema, KPI views, measures and dashboards."""
