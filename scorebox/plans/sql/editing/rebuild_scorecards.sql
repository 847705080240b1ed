SELECT * FROM scorecards
