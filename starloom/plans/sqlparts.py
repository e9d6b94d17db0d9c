"""SQL fragments shared by the DuckDB statements of the reports.

They restate the column rules in plain SQL so the statements beside each job
can check its Spark plan independently.
"""

# UTC calendar day of the epoch-second column Date.
SQL_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(Date / 86400) AS INTEGER))"

# 'yyyy-MM' of the epoch-second column Date, in UTC.
SQL_UTC_MONTH = f"strftime({SQL_UTC_DAY}, '%Y-%m')"

# First-match company rule on Text.
SQL_COMPANY = """CASE WHEN regexp_matches(Text, 'AAPL', 'i') THEN 'Apple'
            WHEN regexp_matches(Text, 'TSLA', 'i') THEN 'Tesla'
            WHEN regexp_matches(Text, 'MSFT', 'i') THEN 'Microsoft'
            WHEN regexp_matches(Text, 'GOOGL', 'i') THEN 'Google'
            ELSE 'Other' END"""

# First-match ticker rule of the monthly report on Text.
SQL_MONTHLY_TICKER = """CASE WHEN regexp_matches(Text, 'DE', 'i') THEN 'DE'
            WHEN regexp_matches(Text, 'VEGI', 'i') THEN 'VEGI'
            WHEN regexp_matches(Text, 'TSLA', 'i') THEN 'TSLA'
            WHEN regexp_matches(Text, 'ILMN', 'i') THEN 'ILMN'
            WHEN regexp_matches(Text, 'PFE', 'i') THEN 'PFE'
            WHEN regexp_matches(Text, 'AAPL', 'i') THEN 'AAPL'
            ELSE 'Other' END"""

# Company ID of a company name.
SQL_COMPANY_ID = """CASE Company WHEN 'Apple' THEN 1 WHEN 'Tesla' THEN 2
            WHEN 'Microsoft' THEN 3 WHEN 'Google' THEN 4 END"""
