"""The federation's pipeline jobs: staging, identity resolution, the star schema and reporting."""
