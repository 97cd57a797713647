"""Named queries: each is a function of (spark, data_dir) returning a DataFrame.

Report parameters (day, keyword, page) are keyword arguments with the
dashboard's defaults; nothing is collected to the driver.
"""
