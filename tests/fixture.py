"""A small invented invoice-line table with the awkward cases the analyses must handle."""

# Made up for the tests: 20 lines covering repeats, returns, anonymous and zero-price lines,
# fees, a voucher, an admin note, text-ordered codes and a NULL code.
GOLDEN_ROWS = [
    ("1001", "A1", "RED MUG", 60, "12/1/2010 8:26", 2.5, 1, "UK"),
    ("1001", "B2", "BLUE PLATE", 100, "12/1/2010 8:26", 1.0, 1, "UK"),
    ("1001", "A1", "RED MUG", 10, "12/1/2010 8:26", 2.5, 1, "UK"),
    ("1002", "A1", "RED MUG", 40, "12/1/2010 15:00", 2.5, 1, "UK"),
    ("1002", "B2", "BLUE PLATE", 1, "12/1/2010 15:00", 1.0, 1, "UK"),
    ("1003", "C3", "GREEN BOWL", 100, "12/11/2010 9:05", 0.5, 1, "France"),
    ("1004", "A1", "RED MUG LARGE", 2, "12/5/2010 23:59", 3.0, 2, "UK"),
    ("1004", "B2", None, 4, "12/5/2010 23:59", 1.0, 2, "UK"),
    ("1005", "POST", "POSTAGE", 200, "12/6/2010 0:01", 0.25, 2, "UK"),
    ("1006", "D4", "ADJUSTABLE LAMP", 150, "12/7/2010 10:00", 2.0, 3, "Spain"),
    ("1007", "Gift_0001_30", "VOUCHER", 120, "12/7/2010 10:30", 0.25, 4, "Spain"),
    ("1008", "10", "TEA + COFFEE SET", 1, "12/9/2010 12:00", 8.0, 5, "UK"),
    ("1008", "9", "EXTRA LONG VINTAGE PAISLEY PATTERN PICNIC BASKET", 1, "12/9/2010 12:00", 22.0, 5, "UK"),
    ("1009", "E5", "CANDLE", 3, "12/9/2010 12:10", 1.5, 6, "UK"),
    ("C1010", "A1", "RED MUG", -29, "12/12/2010 11:00", 2.5, 1, "UK"),
    ("1011", "A1", "RED MUG", 5, "12/13/2010 11:00", 2.5, None, "UK"),
    ("1012", "B2", "BLUE PLATE", 0, "12/10/2010 8:00", 1.0, 7, "UK"),
    ("1013", "E5", "CANDLE", 500, "12/10/2010 9:00", 0.0, 7, "UK"),
    ("1014", "A1", "Wrongly Coded", -500, "12/10/2010 9:30", 0.0, None, "UK"),
    ("1015", None, "MYSTERY", 1, "12/10/2010 9:45", 1.0, 6, "UK"),
]
