"""Fund, investor and portfolio analytics, implemented as DataFrame transformations.

These parameter names have the same meaning throughout the package:

``prices``
    One row per fund and price date, from :func:`fundlens.cleaning.prices.get_published_prices`.
``transactions``
    Cleaned, deduplicated transactions, from
    :func:`fundlens.cleaning.transactions.deduplicate_transactions` or the warehouse's fact table.
``holdings``
    One row per fund, snapshot and stock, from :func:`fundlens.cleaning.funds.deduplicate_holdings`.
``master``, ``indices`` and the industry series
    The raw source datasets; duplicate rows do not affect the results.
"""
