-- Run-to-run spread of network delay and latent demand over numbered runs.
WITH r AS (
  SELECT *, regexp_replace(vehiclenetworkperformancemeasurementevaluation_simrun, '^\s+|\s+$', '', 'g') AS simrun FROM network_results
)
SELECT scenario, timeint, count(DISTINCT CAST(simrun AS INTEGER)) AS runs,
       avg(delayavg_all) AS mean_delay, min(delayavg_all) AS min_delay, max(delayavg_all) AS max_delay,
       avg(delaylatent) AS mean_latent_delay, avg(demandlatent) AS mean_latent_demand
FROM r WHERE regexp_full_match(simrun, '[0-9]+')
GROUP BY 1, 2
