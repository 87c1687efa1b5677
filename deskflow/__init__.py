"""deskflow: Spark jobs for a crypto-arbitrage trading desk and a sales CRM.

The package turns landed source tables and API payloads into typed tables and
marts, all as lazy Spark DataFrame plans:

* ``sources``    reading tables, paged payloads and reports; append, upsert and
                 guarded overwrite sinks; incremental cursors.
* ``functions``  column expressions shared by the jobs (rounding, symbol
                 mapping, wei clamping, LIKE lists, boundary time differences).
* ``operators``  relational building blocks: tolerance and as-of joins, range
                 joins, top-per-group, quantiles, funnels, normalisation.
* ``plans``      the jobs themselves: premiums, opportunities, chain data, DEX
                 swaps, hedges, alerts and reports, CRM staging and marts.
* ``streaming``  Structured Streaming drivers for the incremental jobs.
"""

__version__ = "0.1.0"
