"""The warehouse build, KPI, data-quality and change-feed jobs."""
