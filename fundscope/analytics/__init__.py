"""Planning analytics beyond the dashboards: portfolios, trends, history and related projects."""
