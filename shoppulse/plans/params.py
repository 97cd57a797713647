"""Default report parameters of the dashboard queries."""

# The dashboard's report day when none is given, and the keyword searched by
# default on the sale-search page.
REPORT_DAY = "2026-05-18"
SEARCH_KEYWORD = "小麦手机"
ANY_KEYWORD = "red phone"
DAILY_KEYWORDS = [SEARCH_KEYWORD, ANY_KEYWORD, ""]
