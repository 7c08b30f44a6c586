"""Pipeline stages: raw load (Bronze), cleaned layer (Silver), KPI tables (Gold), full refresh."""
