-- The regions of the fleet.
SELECT unnest(['US', 'EU', 'TS', 'STAGE-US', 'STAGE-EU']) AS region
