SELECT DISTINCT milestones.*, device_type FROM milestones JOIN staged USING (user_id)
