-- The interactions without their redeliveries.
SELECT DISTINCT *, lower(kind) IN ('click', 'save', 'share') AS engaged FROM pin_interactions
