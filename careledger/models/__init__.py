"""DataFrame transformations for the three warehouse layers: raw, staging and marts.

Throughout the models a *receipt* is a prescription, not a proof of payment.
"""
