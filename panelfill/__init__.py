"""panelfill: gap filling for periodically reported indicator panels, on Spark.

Landed survey responses (registry pages, value records, request envelopes)
become a typed entity x period x indicator panel; missing target-year cells
are filled by per-class rules (trailing mean, bounded carry-forward); each
cell is tagged with its provenance, manual overrides are applied, the result
is compared with what is already published, and the change set, audit file
and review reports are produced.  Every step is a DataFrame -> DataFrame
function built from Spark's own SQL functions, so Catalyst plans the chain.
"""

from panelfill.spec import DEFAULT_SPEC, Spec

__all__ = ["DEFAULT_SPEC", "Spec"]
