"""DataFrame steps the reports are composed of: header removal, field
splitting, width/year/value guards, key normalisation, aggregation and
ordering. Each takes and returns a DataFrame so they chain with
``DataFrame.transform``."""
