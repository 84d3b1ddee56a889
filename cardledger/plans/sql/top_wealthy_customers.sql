SELECT id, gender, address, per_capita_income, yearly_income FROM clean_users
ORDER BY yearly_income DESC NULLS FIRST, id LIMIT 10
