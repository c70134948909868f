"""Market analytics: the weekly competitor job and reports on vendor GMV and price estimates.

GMV is gross merchandise value.
"""
