"""Deal stage names, exactly as they appear in the sales feed."""

FUNNEL_STAGES = (
    "Lead Created",
    "Demo Scheduled",
    "Proposal Sent",
    "Contract Signed",
    "Closed Won",
)
LEAD, WON = FUNNEL_STAGES[0], FUNNEL_STAGES[-1]
LOST, ON_HOLD = "Closed Lost", "On Hold"
OPEN_STAGES = FUNNEL_STAGES[:-1]
DEAL_STAGES = (*FUNNEL_STAGES, LOST)
