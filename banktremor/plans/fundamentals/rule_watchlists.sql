-- builds on: rule_rankings
SELECT * FROM rule_rankings WHERE rank_no <= 10
