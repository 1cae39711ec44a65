-- The moment that jobs take as now unless they are given another.
SELECT TIMESTAMPTZ '2024-01-31 00:00:00+00'
