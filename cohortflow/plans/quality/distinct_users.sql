SELECT count(*) AS users FROM milestones
