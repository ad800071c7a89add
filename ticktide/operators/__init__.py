"""DataFrame operators: prices, recipes, screens, arbitrage, statistics, quality."""
