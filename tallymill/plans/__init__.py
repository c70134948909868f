"""Jobs and reports for each business domain, composed from the operators.

Each domain's ``queries`` module runs its reports against a directory of raw tables. Its ``sql``
directory contains independent reference implementations used by the tests.
"""
